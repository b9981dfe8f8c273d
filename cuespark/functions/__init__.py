"""Column expressions shared by the operators: time codes, text, paths, language tags."""
