"""PII detection and redaction using regex patterns, plus a trained model for what they miss."""
