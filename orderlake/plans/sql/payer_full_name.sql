SELECT id, concat_ws(' ', payer."name".given_name, payer."name".surname) AS payer_name FROM order_docs
