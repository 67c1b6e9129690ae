"""The known event types, their payload schemas, and typed or generic views of payloads."""
