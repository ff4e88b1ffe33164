"""Machine learning models trained on song plays and user activity."""
