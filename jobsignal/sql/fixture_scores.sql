SELECT * FROM fixture
