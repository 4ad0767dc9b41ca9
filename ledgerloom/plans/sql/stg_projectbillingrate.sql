-- Billing rates per project and title, repeats kept.
SELECT projectid AS project_id, titleid AS title_id, rate AS billing_rate FROM projectbillingrate
