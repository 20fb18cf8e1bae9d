SELECT * FROM test_texts WHERE text IS NOT NULL AND label IN (0, 1)
