"""Jobs that build, incrementally load and maintain the SCD2 dimension."""
