SELECT * FROM oil_filled
