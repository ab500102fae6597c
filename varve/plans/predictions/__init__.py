"""Jobs that train models on customer history and generate predictions."""
