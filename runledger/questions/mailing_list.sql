SELECT user_id,
       if(last_name IS NULL, email, format('{} {} <{}>', first_name, last_name, email)) AS recipient
FROM users
