SELECT * EXCLUDE (edition) FROM gold_editions WHERE edition = 'standard'
