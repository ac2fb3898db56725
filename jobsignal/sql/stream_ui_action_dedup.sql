SELECT DISTINCT * FROM ui_actions
