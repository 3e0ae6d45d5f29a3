SELECT * FROM estimates e WHERE vintage = (SELECT max(o.vintage) FROM estimates o WHERE o.index_id = e.index_id)
