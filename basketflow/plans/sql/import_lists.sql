WITH {import}
SELECT * FROM good
