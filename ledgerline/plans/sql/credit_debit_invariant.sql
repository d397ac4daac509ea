SELECT DISTINCT transaction_id, debit_credit_indicator, amount, signed_amount, credit_amount,
       debit_amount
FROM fct_account_transaction
WHERE (credit_amount - debit_amount) IS DISTINCT FROM signed_amount
