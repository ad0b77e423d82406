-- One row per seq of the payment log.
select distinct seq, op, payment_document_id, registration_id, logged_at from payment_log
