SELECT t.seq, t.symbol, t.customer_id, t.shares, client.display_name, company.company_name
FROM trades t
LEFT JOIN {{client_lookup_feed}} client ON client.is_current AND client.msg_key = t.customer_id
LEFT JOIN {{company_lookup_feed}} company ON company.is_current AND company.msg_key = t.symbol
