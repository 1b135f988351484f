SELECT DISTINCT industry FROM companies WHERE industry IS NOT NULL
