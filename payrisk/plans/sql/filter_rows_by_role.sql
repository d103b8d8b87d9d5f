-- needs: silver
SELECT user_id, country FROM silver_usr WHERE country IN ('PE', 'CO', 'MX', 'CL', 'AR')
