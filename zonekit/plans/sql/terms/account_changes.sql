SELECT DISTINCT * FROM crm_accounts WHERE account_id IS NOT NULL
