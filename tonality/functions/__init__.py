"""Column builders: text cleaning, label maps, hashing and array maths, all JVM-side."""
