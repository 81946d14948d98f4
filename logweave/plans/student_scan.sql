-- The students table: first column as an integer, and the name.
SELECT CAST(id AS INTEGER) AS id, name FROM students
