SELECT DISTINCT * FROM account_transaction
