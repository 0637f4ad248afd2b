SELECT id, name, doubanScore, actorList FROM films WHERE id = (SELECT min(id) FROM films)
