-- filter_by_reviewer
SELECT * FROM cleaned WHERE Name = 'Ahmad Ismail'
