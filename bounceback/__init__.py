"""Hospital readmission analytics and risk models on Apache Spark."""
