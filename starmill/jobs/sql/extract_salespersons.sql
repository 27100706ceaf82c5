SELECT person_id AS salesperson_id, if(is_employee, first_name, NULL) AS first_name,
       if(is_employee, last_name, NULL) AS last_name
FROM active_salespersons
