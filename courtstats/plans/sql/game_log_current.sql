-- current version of every player game row
WITH @current_rows@
SELECT * FROM current_rows
