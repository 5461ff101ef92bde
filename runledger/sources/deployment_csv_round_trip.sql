SELECT * FROM deployment
