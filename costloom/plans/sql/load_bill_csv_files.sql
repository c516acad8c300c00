SELECT * FROM normalize_bill
