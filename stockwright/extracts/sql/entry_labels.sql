SELECT * FROM (VALUES
    (0, 'Purchase'), (1, 'Sale'), (2, 'Positive Adjmt.'), (3, 'Negative Adjmt.'), (4, 'Transfer'),
    (5, 'Consumption'), (6, 'Output'), (7, 'Assembly Consumption'), (8, 'Assembly Output')
) AS labels (entry_type, label)
