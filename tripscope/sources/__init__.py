"""Table access and the text exchange forms older jobs read and write."""
