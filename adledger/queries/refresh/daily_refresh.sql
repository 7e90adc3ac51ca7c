SELECT * FROM multi_platform_refresh WHERE platform = 'facebook'
