-- the streamed current rows equal the batch reduction
WITH @current_rows@
SELECT * FROM current_rows
