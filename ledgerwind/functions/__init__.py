"""Column expressions that run entirely in the JVM and return null instead of failing on invalid input."""
