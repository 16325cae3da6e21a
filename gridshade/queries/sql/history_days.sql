SELECT DATE '2023-12-01' + CAST(range AS INTEGER) AS cache_date FROM range(60)
