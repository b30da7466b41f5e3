WITH {import}
SELECT * FROM last
