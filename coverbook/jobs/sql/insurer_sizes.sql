SELECT * FROM sizes
