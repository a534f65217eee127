SELECT *
FROM (VALUES (1, 'home'), (2, 'work'), (3, 'work'), (4, 'education'), (5, 'shop'), (8, 'leisure')) book(code, purpose)
