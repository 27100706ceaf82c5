SELECT * FROM buying_stores
