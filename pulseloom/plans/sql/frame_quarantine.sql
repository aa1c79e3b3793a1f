SELECT * FROM outcomes WHERE status != 'ok'
