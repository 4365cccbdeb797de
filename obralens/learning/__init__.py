"""Machine learning models trained on project data and problem descriptions."""
