SELECT * REPLACE (
    nullif(days_decision, 365243) AS days_decision,
    nullif(days_first_drawing, 365243) AS days_first_drawing,
    nullif(days_first_due, 365243) AS days_first_due,
    nullif(settled_days, 365243) AS settled_days
)
FROM previous_application
