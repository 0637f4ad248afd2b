SELECT id, CAST(doubanScore AS VARCHAR) AS value FROM films
