SELECT * FROM phones WHERE phone_type IN ('CELL', 'MOBILE')
