SELECT DISTINCT date_key, order_day AS date_actual, year(order_day)::SMALLINT AS year,
       quarter(order_day)::SMALLINT AS quarter, month(order_day)::SMALLINT AS month,
       day(order_day)::SMALLINT AS day, isodow(order_day)::SMALLINT AS weekday
FROM recent_orders
