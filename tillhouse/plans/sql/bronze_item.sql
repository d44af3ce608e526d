SELECT * FROM src_item
