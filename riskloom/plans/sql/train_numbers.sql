-- The numeric cells of the training applications, id and label included.
WITH forms AS (SELECT {'sk_id_curr': sk_id_curr, 'target': target} AS owner, * FROM application_train)
SELECT owner.*, attribute, number FROM {{owned_cells forms}} WHERE NOT is_text
