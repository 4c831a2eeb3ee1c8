SELECT * FROM listings WHERE rank <= 50
