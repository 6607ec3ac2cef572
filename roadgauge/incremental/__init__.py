"""Jobs that apply deliveries to existing tables incrementally, without a full reload."""
