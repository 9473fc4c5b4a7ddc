"""Views of the hearing calendar by case, by room and by person."""
