"""Film-rating analytics and recommendations on PySpark. An "item" is a film."""
