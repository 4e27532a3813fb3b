"""Clinical pipelines that compose operators to turn hospital tables into features, models and reports."""
