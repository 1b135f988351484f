SELECT seq, upper(symbol) AS msg_key, company_name,
       seq = max(seq) OVER (PARTITION BY upper(symbol)) AND company_name IS NOT NULL AS is_current
FROM companies
WHERE symbol IS NOT NULL
