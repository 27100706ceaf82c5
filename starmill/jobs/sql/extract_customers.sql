SELECT * EXCLUDE (full_name) FROM buying_customers
