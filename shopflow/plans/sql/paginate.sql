SELECT * FROM (
    SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS position, id, doubanScore FROM films
) WHERE position BETWEEN 1 AND 20
