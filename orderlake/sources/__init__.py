"""Where data comes from and goes to: lake tables, the JSON bronze lake, the
order generator, the order API and the serving database."""
