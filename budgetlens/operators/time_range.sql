SELECT timezone('UTC', min("timestamp")) AS min_time, timezone('UTC', max("timestamp")) AS max_time FROM transaction_metrics
