"""RFM scores, behavioural features and segments."""
