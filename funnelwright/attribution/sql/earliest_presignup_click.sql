SELECT * FROM presignup_clicks
