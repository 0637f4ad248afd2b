SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS INTEGER) AS position, id, name, doubanScore FROM films
) WHERE position <= 10
