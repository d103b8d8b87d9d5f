"""DataFrame -> DataFrame operators of the payment-risk pipelines."""
