-- Every category with the rack and store that hold it.
SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id
