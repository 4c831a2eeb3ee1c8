SELECT * FROM popular_lists
