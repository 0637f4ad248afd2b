"""The data work, as DataFrame to DataFrame functions shared by batch queries and streaming jobs."""
