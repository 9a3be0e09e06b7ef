SELECT * FROM cascade_methods
