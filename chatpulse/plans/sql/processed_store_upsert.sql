SELECT * FROM store
