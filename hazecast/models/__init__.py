"""Models of pollution as a function of weather. All are fitted on weighted points, never on expanded pairs."""
