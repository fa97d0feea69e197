SELECT company, kind, code, name, name_2, address, city, state, post_code, country, phone, email,
    posting_group, payment_terms, currency_code, lead_time_calc, price_group, salesperson_code,
    credit_limit
FROM address_cards
WHERE kind = 'location' OR (kind IN ('customer', 'vendor') AND blocked = 0)
